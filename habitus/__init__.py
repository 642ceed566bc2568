"""habitus: mine recurring routines from context histories with Spark.

A context says where an entity was (``location``) and what it was doing
(``situation``) at a time. The library imports contexts from files, JSON
feeds or databases (batch or incremental), stores them in a partitioned
history, arranges them into time-ordered sequences, mines frequent
sequential patterns and records how each pattern's frequency changes
between runs. It also counts matching text lines and builds TF-IDF
features over short texts.

Every operator is a plain function from DataFrame(s) to DataFrame built
from Spark SQL expressions, Spark ML stages and Structured Streaming.
"""

__all__ = ["schemas", "session"]
