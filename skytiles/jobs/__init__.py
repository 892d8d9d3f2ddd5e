"""Catalog jobs: one function of (spark, data_dir) per job, returning a DataFrame.

``data_dir`` holds the catalog tables as Parquet (detections, sky_objects,
detection_lines, object_lines, manifest_lines).  Beside the jobs whose
result SQL can state, DuckDB SQL over the same tables describes the result
by brute force; the tests compare the two.
"""
