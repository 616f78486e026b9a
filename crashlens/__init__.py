"""crashlens: road-collision reports and analyses on Apache Spark.

Start with :mod:`crashlens.jobs` (one function per job over a folder of
tables), :mod:`crashlens.plans.reports` (the eight reports as DataFrame
functions), :mod:`crashlens.plans.pipeline` (configured runs writing report
folders) and :mod:`crashlens.streaming.streams` (streaming versions).
"""

__version__ = "0.1.0"
