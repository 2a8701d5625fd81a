"""harvestkit: OAI-PMH harvesting and repository migration as Spark jobs.

Subpackages: ``sources`` (capture tables, fetching), ``functions`` (column builders
and the Arrow-batch parsers), ``operators`` (DataFrame operators and their jobs),
``plans`` (whole-harvest pipelines and archives) and ``streaming``.
"""
