"""dictforge: metadata-driven data migration as PySpark DataFrame jobs.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame to
DataFrame operators), ``sources`` (schemas, readers, the entity store),
``plans`` (jobs over a folder of tables) and ``streaming`` (Structured
Streaming jobs).
"""
