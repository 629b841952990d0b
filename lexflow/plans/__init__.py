"""Named jobs over a folder of input tables.

Every function here takes ``(spark, data_dir)`` (plus keyword parameters with
the service's defaults), reads the tables it needs from ``data_dir`` and
returns a DataFrame. Reference SQL constants beside them state, where SQL can,
what the job returns; the tests compare the two.
"""
