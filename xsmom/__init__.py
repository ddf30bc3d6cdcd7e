"""Cross-sectional momentum research on monthly return panels, as Spark jobs.

Subpackages:

* ``functions``: column expressions (text parsers, distribution functions, formatting);
* ``sources``: reading raw feeds and writing clean tables;
* ``operators``: DataFrame operators (ingestion, signals, ranks, portfolios,
  regressions, wealth, runs, rank stability);
* ``plans``: end-to-end studies, each a function of (spark, data folder);
* ``streaming``: incremental ingestion and incremental studies.
"""

__version__ = "0.1.0"
