"""reelvec: video embedding pipelines expressed as Spark DataFrame jobs.

The package turns an archive of video files into tables of patch and frame
embeddings, and reports on what a run produced. Every step is a DataFrame
transformation, so Catalyst plans the work and the cluster scales it:

* ``sources``    read listings, probe output, raw clips and collection tables
* ``functions``  column expressions shared by many jobs (paths, vectors, logs)
* ``operators``  reusable DataFrame -> DataFrame steps (dedupe, reshape, pool,
                 ids, search, clustering, ...)
* ``plans``      named end-to-end jobs over a folder of input tables
* ``streaming``  Structured Streaming forms of the incremental jobs
"""

__version__ = "0.1.0"
