"""loglake: batch, speed and serving layers for telecom transaction logs on Spark.

Landed log files and topic records are parsed by one declarative format (``loglake.spec``) into
the report and summary layouts; ``loglake.plans`` holds the batch jobs, ``loglake.streaming`` the
stream jobs, and both are built from the column functions, operators, sources and sinks of the
other sub-packages.
"""
