"""Spark-native geocoding and spatial enrichment of address tables.

The package turns raw address uploads into located, census-tagged and
classified tables. Every job is a function from DataFrames to a DataFrame:

* ``geoweave.functions`` - column expressions (address text rules, geometry,
  provider-reply parsing, census codes) that stay inside Spark's JVM.
* ``geoweave.operators`` - table jobs built from those expressions: geocoding
  joins, spatial joins, census linkage, classification and quality reports.
* ``geoweave.sources`` - readers and writers for the text, columnar and GIS
  formats the jobs exchange.
* ``geoweave.streaming`` - incremental versions of ingest and geocoding.
* ``geoweave.plans`` - named end-to-end jobs over a folder of input tables.
"""

__version__ = "0.1.0"
