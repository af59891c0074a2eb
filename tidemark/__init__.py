"""tidemark: batch analytics jobs expressed as Spark DataFrame plans.

The library is organised by layer:

* ``sources``   - readers and writers for the text formats the jobs exchange;
* ``functions`` - reusable column expressions (tokenising, keyed random draws,
  number formatting, trimming);
* ``operators`` - ``DataFrame -> DataFrame`` building blocks grouped by domain
  (weather measures, words, ordering, joins, links, graph, linear algebra,
  survey features, ensembles, dataset checks);
* ``plans``     - end-to-end jobs that read a folder of tables and chain the
  operators, one function per job, each taking ``(spark, data_dir)``;
* ``streaming`` - incremental versions of the weather and word jobs built on
  Structured Streaming.
"""

__version__ = "0.1.0"
