"""DataFrame -> DataFrame building blocks.

Operators take typed event DataFrames (see ``feedpulse.sources``) plus explicit
time bounds and return small aggregated DataFrames. None triggers an action
except where a docstring says so; plans and sinks decide when work runs.
"""
