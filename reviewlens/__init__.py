"""reviewlens: product-review analytics on Spark DataFrames.

The package reads labelled review files into a typed review table and answers
questions about it with distributed Spark jobs: score and popularity rankings,
word frequencies, reviewer helpfulness, PageRank over the co-review graph,
ALS recommendations and their evaluation by mean average precision.

Layout:

* ``functions``  column expressions shared by many operators (rounding, words, votes)
* ``sources``    table readers and the parsers for delivered text files
* ``operators``  DataFrame -> DataFrame building blocks, one module per topic
* ``plans``      end-to-end jobs over a folder of tables, reports and loads
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
