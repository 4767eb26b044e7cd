"""hitparade: music-chart, replication and track/listing analytics as Spark jobs.

Every job is a plain function over DataFrames.  Sub-packages:

* ``functions``  - Column expressions (dates, cleaning, CSV fields, binning).
* ``sources``    - readers and writers: web pages, landing files, CSV, JDBC,
                   versioned file tables.
* ``operators``  - reusable DataFrame operators (analytics, change application,
                   profiling, features, nearest neighbours, metrics, PCA,
                   clustering, regression).
* ``plans``      - the end-to-end jobs that read a folder of Parquet tables.
* ``streaming``  - the Structured Streaming replication job.
"""

__version__ = "0.1.0"
