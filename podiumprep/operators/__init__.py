"""Schema-agnostic ``DataFrame`` operators for cleaning, joining and profiling.

Helper columns are prefixed with an underscore. Grouping column names must not collide with the
operator's output columns.
"""
