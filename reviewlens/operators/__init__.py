"""DataFrame operators over the review table and the tables derived from it.

Each function takes DataFrames with the review columns it needs and returns a
DataFrame. No data-sized result is collected to the driver: a few operators
read one number or a bounded list (a count of hot products, the product
count, per-partition sizes) to choose their plan, and some write an
intermediate table to the checkpoint folder to cut lineage. Where a query can be stated in
SQL, the module keeps that statement beside the code as a constant; the tests
run it in DuckDB over the same tables and compare.
"""
