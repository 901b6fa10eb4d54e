"""lendstar: a Spark warehouse for consumer-credit applications.

It loads a raw application feed, standardises and validates every line against
a rule catalogue, quarantines failures with their reasons, builds a star schema
and serves analytical marts, reconciliation gates, incremental and streaming
loads, late-outcome merges, portfolio analytics and risk models - all as
DataFrame plans that Spark optimises and runs at scale.
"""
