"""Batch jobs and reports over the clinic network's tables.

Every public function takes a SparkSession and the source table directory and returns a DataFrame.
Jobs that write output also take `out_dir`: rerunning with the same directory overwrites the outputs,
and if it is omitted they are written to a new directory under `spark.checkpoint.dir`.

The files in `sql/` are reference implementations in plain DuckDB SQL, which the tests compare against.
"""
