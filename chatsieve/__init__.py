"""chatsieve: screen chat traffic against labelled example texts on Spark.

The library cleans noisy, already word-segmented messages, mines the words
that characterise each label of a small curated seed set, and finds each
message's closest seeds either by weighted word overlap (the lexical matcher)
or by the cosine of mean word vectors (the semantic matcher).  Every step is a
DataFrame-to-DataFrame function, so the whole job is one Catalyst plan that
Spark partitions, shuffles and retries on its own.

Layout:

* ``functions`` - column expressions: validity, tokenising, cleaning, output
  formats, and the size-checked broadcast helper.
* ``sources`` - readers for the stored tables and for tab-separated files,
  and the tab-separated writer.
* ``operators`` - relational building blocks: corpus statistics, weights,
  the inverted index, pair scoring, embedding and top-k ranking.
* ``plans`` - the end-to-end jobs and the reports built on them, each also
  exposed as a function of ``(spark, tables_folder)``.
* ``streaming`` - Structured Streaming versions of the per-message jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
