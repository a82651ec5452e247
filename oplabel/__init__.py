"""oplabel: label API audit-log events with the API operation they belong to, on Spark.

Every event of an audit log carries a request URI and a verb.  An operation
catalog lists API operations with an HTTP-style method and a regular expression
over request URIs.  The library matches URIs against the catalog, resolves the
winner of each (request_uri, verb) key, writes labels back as new table
snapshots, reports match quality, and exchanges data through PostgreSQL COPY
text dumps, JDBC connections, SQL update scripts and streams.

Sub-packages:

* ``functions``  - Column-level building blocks (verb to method, pattern
  helpers, COPY text escaping, SQL quoting).
* ``sources``    - reading and writing tables, dumps, databases and scripts.
* ``operators``  - DataFrame-to-DataFrame operators (matching, resolution,
  updates, reports, export).
* ``plans``      - whole jobs over a folder of tables, one function per job.
* ``streaming``  - Structured Streaming jobs over newly arriving events.
"""

__version__ = "0.1.0"
