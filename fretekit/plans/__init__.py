"""Named queries and jobs composed from the operators.

Every query function takes ``(spark, base)``, where ``base`` is the folder that
holds the input tables (``fretes_raw.parquet``, ``mapa_microrregiao.parquet``,
``registros_api.parquet``), and returns a DataFrame.  Jobs write their results to
folders given as arguments.
"""
