"""The retail warehouse built from the operators: entity specs, models, the daily refresh,
data-test suites and the reports run on the written tables."""
