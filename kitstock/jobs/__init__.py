"""Job entry points. Every job takes ``(spark, source)`` and returns a DataFrame.

``source`` specifies the input tables (see :class:`kitstock.sources.inputs.Inputs`). Jobs that persist tables
also take an ``output`` folder; by default they write to scratch space that is deleted when the application exits.

Each ``*_sql`` module is a DuckDB SQL reference implementation of the corresponding job module, written for
clarity rather than scale. The tests validate job output against it.
"""
