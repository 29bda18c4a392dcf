"""DataFrame operators.

Operators expect typed DataFrames in which null is the only missing value, as returned by the
``riskframe.sources`` readers. Pass other inputs through ``sources.tables.conform_to_schema`` first.
"""
