"""Jobs: each reads the tables of a data folder and returns a DataFrame.

Jobs that write (loads, staging, exports) write into a fresh folder under the
session's shared folder (``spark.checkpoint.dir``) and return what they wrote,
read back, so results survive the loss of an executor.
"""
