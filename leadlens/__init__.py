"""leadlens: lead-funnel and attribution analytics on Spark DataFrames.

The package turns raw lead feeds, appointment requests, loan visits, call
logs and credit-bureau extracts into deduplicated leads, campaign and channel
mappings, conversion attribution, call-centre follow-up measures, credit
segments and funnel reports.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark's own relational operators so that Catalyst plans
and distributes the work.

Layout
------
``functions``  column expressions (phones, cities, dates, amounts, JSON forms)
``operators``  table operators grouped by domain (leads, campaigns, calls, ...)
``sources``    table readers and sinks (full refresh, snapshot, rolling months)
``plans``      whole jobs and named reports over a folder of input tables
``streaming``  an incremental variant of the intraday lead report
"""

__version__ = "0.1.0"
