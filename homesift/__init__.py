"""homesift: curate property listing snapshots and match them to buyers' requests on Spark.

The package is organised by layer:

* ``sources``   - table schemas, readers, catalog registration and table writes;
* ``functions`` - Column expressions (dates, schools JSON, text, formatting, prompts);
* ``operators`` - DataFrame-to-DataFrame steps (curation, matching, replies, sessions);
* ``plans``     - end-to-end jobs that read a folder of tables and return a result;
* ``streaming`` - Structured Streaming versions of the jobs, with checkpointed sinks.
"""

PRICE_FLOOR = 30_000
SHORTLIST_SIZE = 20
