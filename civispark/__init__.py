"""Spark jobs for dated releases of a national street and house-number register.

A release is a full snapshot named by an 8-digit ``YYYYMMDD`` label. Every
operator takes and returns DataFrames that carry a ``release`` column, so one
job handles a single release, a backfill of many, or a stream of arrivals.

Subpackages:

* ``functions``: column expressions (coordinate rules, CSV text handling,
  number formatting, labels).
* ``sources``: delivered CSV text, release tables, manifests and CSV exports.
* ``operators``: the report, summary, ranking, comparison, quality and
  change analyses as DataFrame-to-DataFrame functions.
* ``plans``: jobs over a folder of tables, and the end-to-end release run.
* ``streaming``: Structured Streaming versions of the counting jobs.
"""

__version__ = "0.1.0"
