"""Ready-to-run plans that apply jobs and operators to a folder of tables to produce one result.

A plan is called as `plan(spark, data_dir)` and returns a DataFrame; its other parameters are optional
keyword arguments. Plans never modify `data_dir`. Writes go to a store at `out_dir`, or to a new
store under `spark.checkpoint.dir`, seeded with copies of the input tables.
"""
