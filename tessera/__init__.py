"""tessera: Spark jobs that turn raw music-streaming logs, song catalogues and
geographic reference files into analysis-ready tables.

Subpackages:

* ``sources``   -- readers for the raw inputs (JSON trees, JSON Lines logs,
  numbered text lines, CSV exports, tab-separated gazetteers, ward polygons).
* ``functions`` -- column expressions (calendar parts, ids, grid keys,
  point-in-polygon and great-circle arithmetic).
* ``operators`` -- DataFrame -> DataFrame building blocks (keyed merges,
  play matching, dense ids, spatial joins, loads, quality checks).
* ``plans``     -- the jobs themselves: star-schema builds, reports, keyed
  lookup tables, geocoding, checks.  Each public job takes
  ``(spark, input_dir)`` and returns a DataFrame.
* ``streaming`` -- Structured Streaming versions of the log ingest.
"""

__version__ = "0.1.0"
