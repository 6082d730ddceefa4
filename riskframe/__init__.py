"""riskframe: landslide-susceptibility scoring and classification on Spark.

The package turns raw site surveys and raster map exports into typed
tables, scores them with rule-based scorecards, samples and splits them
reproducibly, trains Spark ML tree ensembles and evaluates every scorer with
exact, distributed metrics.

Sub-packages:

* ``sources``   - declared schemas, loading, cleaning and validation.
* ``functions`` - ``Column`` builders: scorecard terms, distances, text.
* ``operators`` - DataFrame-to-DataFrame building blocks (sampling,
  encoding, metrics, grids, models).
* ``plans``     - the jobs a data team runs, one function per result table.
* ``streaming`` - Structured Streaming versions of the survey jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
