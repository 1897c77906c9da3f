"""snapclean: Spark jobs that land paginated person records as raw snapshots and clean them.

The package is organised by what a piece of code works on:

* ``functions``  - ``Column -> Column`` rules (number parsing, era years, unit conversion,
  category codes, placeholder nulling, snapshot path parsing, page JSON decoding).
* ``operators``  - ``DataFrame -> DataFrame`` steps built from those rules (cleaning profiles,
  filters, counts, quality reports, history, raw-zone and page-log checks).
* ``sources``    - readers: tables, the raw zone, the paginated API.
* ``sinks``      - writers: CSV in both dialects, snapshot landing.
* ``plans``      - end-to-end jobs and the named queries built on them.
* ``streaming``  - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
