"""plainstats: text statistics, employee reports and k-means clustering on Spark.

The package is organised by what the code is:

- ``functions``: column expressions (tokenising, vector distances, parsing).
- ``sources``: readers and parsers for the input tables and files.
- ``operators``: DataFrame-in, DataFrame-out computations.
- ``plans``: named reports and batch jobs over a folder of tables, including
  jobs that write their results.
- ``streaming``: Structured Streaming versions of the running reports.
- ``storage``: the session's shared folder for written results.
- ``cli``: a command line for the batch jobs (``spark-submit``).
"""

__version__ = "0.1.0"
