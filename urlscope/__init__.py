"""urlscope: profile, explain and classify labelled phishing-URL data on Spark.

The package is organised by what a data team touches:

* ``sources``    reading the record tables, raw CSV feeds, and saved models;
* ``functions``  column expressions (URL lexing, HTML tag counting, hashing);
* ``operators``  reusable DataFrame -> DataFrame building blocks;
* ``plans``      named analyses and whole jobs bound to the record columns;
* ``streaming``  Structured Streaming jobs over the submission stream.
"""

__version__ = "0.1.0"
