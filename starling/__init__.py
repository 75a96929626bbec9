"""starling: Spark jobs for social-post exports and landing-file compaction.

The package is organised as
  * ``functions``  - column expressions (file dates, hashtags, times, keys),
  * ``sources``    - readers for export tables, CSV/zip payloads and listings,
  * ``operators``  - DataFrame-to-DataFrame transforms (activity, replies,
                     handles, hashtags, graph, landing, quality, approximate),
  * ``plans``      - end-to-end jobs that read tables and write outputs,
  * ``streaming``  - Structured Streaming versions of those jobs.
"""

__version__ = "0.1.0"
