"""paddock: layered (bronze / silver / gold) batch analytics on PySpark.

Raw deliveries of a motor-racing results provider are landed into bronze tables
with lineage, conformed and de-duplicated into silver tables (with a
version-guarded keyed upsert for late corrections), and modelled into a small
star schema in gold.  Everything is expressed with the DataFrame / SQL API so
that Catalyst plans the work; the package never collects data to the driver.

Sub-packages:

* ``functions``  - column expressions (title case, name joining, mixed-format dates, outcome flags)
* ``sources``    - declared schemas, landing-file readers, feed tables, raw JSON line checks
* ``operators``  - reusable DataFrame operators and table sinks (batch replace, safe overwrite, upsert)
* ``plans``      - the jobs: bronze, silver, gold, analytics, data quality, full / incremental refresh
* ``streaming``  - Structured Streaming versions of the result ingestion jobs
"""

__version__ = "0.1.0"
