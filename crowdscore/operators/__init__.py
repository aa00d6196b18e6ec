"""DataFrame operators: decoding, detection, attribution, tallies, audits and reports."""
