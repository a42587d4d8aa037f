"""Models of viewing behaviour.

Each predictive model is trained on rows before a cutoff date and evaluated on the rest. It writes
its `model`, `predictions` and held-out `metrics` to the given output directory.
"""
