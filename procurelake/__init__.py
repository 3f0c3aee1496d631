"""procurelake: data-quality operators and procurement marts on Apache Spark.

The library turns three messy landing inputs (a supplier master, purchase orders
with nested lines, incident reports) into validated layers and reporting marts:

* ``functions``  - column expressions (date parsing, integer rules, text folding,
  e-mail, phone and country normalisation), all evaluated inside the JVM.
* ``operators``  - DataFrame -> DataFrame building blocks: validation rules that tag
  a quarantine reason, skew-safe duplicate handling, survivorship, profiling,
  similarity correction, marts, calendar panels, scores and distributed ranking.
* ``sources``    - readers and writers for the landing formats and stored tables.
* ``plans``      - the composed cleaning chains, the gold build, the full refresh
  and one job per published report.
* ``streaming``  - continuous incident cleaning with retractions.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
