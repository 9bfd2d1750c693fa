import random

from kitstock.operators.near_match import join_within_one_edit
from tests.support import assert_rows_equal, make_dataframe


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_join_within_one_edit_matches_brute_force(spark):
    rng = random.Random(3)
    probes, targets = (
        {
            "",
            "ab" * 60 + suffix,
            *("".join(rng.choices("ab前🔧", k=rng.randint(1, 5))) for _ in range(150)),
        }
        for suffix in ("", "c")
    )
    all_pairs = [
        (probe, target, edit_distance(probe, target))
        for probe in probes
        for target in targets
    ]
    probes_df = make_dataframe(spark, list(zip(probes)), "typed string")
    targets_df = make_dataframe(spark, list(zip(targets)), "name string")
    matches_df = join_within_one_edit(probes_df, "typed", targets_df, "name")
    assert_rows_equal(matches_df, [pair for pair in all_pairs if pair[2] <= 1])
