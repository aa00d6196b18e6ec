"""crowdscore: find goals in collected tweets and work out who scored them, on Spark.

The package is a set of DataFrame-to-DataFrame functions:

* ``crowdscore.sources``   read raw lines, rosters and saved stage files; write stage files.
* ``crowdscore.functions`` column expressions (text folding, word tests, dates, strict JSON).
* ``crowdscore.operators`` detection, attribution, tallies, audits and reports.
* ``crowdscore.plans``     whole jobs: the leaderboard, staged runs, incremental upserts.
* ``crowdscore.streaming`` the same jobs over a stream of collected lines.
* ``crowdscore.jobs``      one function per job taking (spark, tables_folder).
"""

__version__ = "0.1.0"
