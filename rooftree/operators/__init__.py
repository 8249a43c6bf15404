"""Generic DataFrame operators, parameterized by column name and independent of the housing domain.

Missing values must be represented as null; see `rooftree.functions.columns.nullify_non_finite`.
"""
