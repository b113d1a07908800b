"""cohortlens: Spark jobs for analysing collections of written submissions.

The package turns uploaded exam documents into text, splits texts into numbered
answers, accumulates per-segment language scores into pseudonymised
per-submission tables and compares assignments with descriptive statistics,
rank tests, linear trends, false-discovery-rate correction and correlations.

Every operator is a plain ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function, so they compose with ``df.transform``.  Whole jobs that read the
tables of a data folder live in :mod:`cohortlens.plans`.
"""

__version__ = "0.1.0"
