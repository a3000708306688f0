"""Jobs and reports for the directory, organized by subject area.

Each module contains DataFrame transformations that implement the business logic, and entry points
that take ``(spark, data_dir)``. Entry points that write output also accept ``out_dir``, which
defaults to a new scratch directory. Every entry point returns its main DataFrame.
"""
