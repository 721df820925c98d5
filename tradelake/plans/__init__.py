"""End-to-end jobs.

Every public job here takes ``(spark, data_dir)``: it reads the landing tables
below ``data_dir`` (one Parquet dataset per table, named after the table) and
returns a DataFrame.  Jobs that land or rebuild tables keep them in the lake of
that folder (see :func:`tradelake.session.home`).

* ``census_reports``  partner, commodity, port and state reports; rankings; revisions
* ``wits_reports``    annual WITS product slices, shares, totals and the import/export mix
* ``timeline``        the tariff timeline step by step, its stored table, and trade beside tariffs
* ``api``             staged views, paged queries, SQL over the views, JSON records
* ``ingest_jobs``     fetch-log decoding, acceptance, request plans, landing and rejects
* ``current_reports`` figures counted once and as last revised
* ``analysis``        surcharge periods, tariff effect, level breaks, roll-up, gold table, port reach, search
* ``lakehouse``       raw tables, the full lake refresh, the whole flow from responses, the landing check
* ``arrivals``        landing responses as they arrive
* ``dashboard``       one-selection queries over a built lake

Where a job's result can be stated in SQL, the module holds that statement as
a constant named after what it computes; the tests compare the job with it.
"""
