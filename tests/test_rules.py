import pytest

from kitstock import STRICT_RULES, Rules


def test_rules_round_trip_through_json():
    assert Rules.from_json(STRICT_RULES.to_json()) == STRICT_RULES


def test_from_json_uses_defaults_for_omitted_fields():
    assert Rules.from_json('{"variant_cap": 2, "hold_tokens": []}') == Rules(
        variant_cap=2.0, hold_tokens=()
    )


@pytest.mark.parametrize(
    "text",
    [
        '{"hold_token": ["1"]}',
        '{"hold_tokens": "47-1"}',
        '{"hold_tokens": [""]}',
        '{"variant_cap": "4"}',
        '{"unit_suffix": ""}',
        '{"sum_locations": "no"}',
    ],
)
def test_from_json_rejects_invalid_config(text):
    with pytest.raises(ValueError):
        Rules.from_json(text)
