"""Jobs over the applicant tables, each a function of ``(spark, source_dir)``.

``applicants`` builds the raw and clean wide tables every job starts from;
``reports`` holds the portfolio reports, ``profiles`` the per-measure
statistics, ``audits`` the source-data checks, ``history`` the version and
snapshot jobs, ``builds`` the jobs that write tables, ``models`` the
segmentation and default-risk models.
"""
