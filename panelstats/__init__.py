"""panelstats: exact box-plot statistics, outlier trimming, entity rankings and
target correlations over long panel tables (entity, period, indicator, value),
written as Spark DataFrame operators that keep every step distributed.

Subpackages:

* ``sources``   - reading raw indicator rows and CSV text lines, typed observations,
                  the headerless pairs export.
* ``functions`` - column-level helpers: the value number rule, export keys.
* ``operators`` - distributed exact ranks, box plots, trimming, scaling, summaries,
                  rankings, correlations, regression, catalogue checks, data quality.
* ``plans``     - end-to-end reports and the table-folder jobs built from them.
* ``streaming`` - Structured Streaming versions of ingest, moments, report, ranking
                  and export.
"""

__version__ = "0.1.0"
