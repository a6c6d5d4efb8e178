"""Generic distributed operators: DataFrame in, DataFrame out, columns by name.

Every statistic takes ``by`` (a list of key columns, possibly empty) so that one plan
computes it for five segments or for fifty thousand drivers at once.
"""
