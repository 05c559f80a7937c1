"""vellum: catalog curation jobs for research-data portals, written as Spark DataFrame plans.

The library turns the day-to-day work of a data-portal curator -- profiling study tables,
mapping them onto controlled vocabularies, validating annotations against class schemas,
matching staged deliveries to released files and planning bulk migrations -- into
DataFrame-to-DataFrame operators that run over whole catalogs at once.

Layout:
    functions/  column-expression helpers (missing-value predicates, names, JSON values, CSV fields)
    sources/    readers and writers (tables, study-table lines, annotations, VCF lines, file trees)
    operators/  DataFrame operators grouped by area
    plans/      jobs: each takes (spark, tables_dir) and returns a DataFrame
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
