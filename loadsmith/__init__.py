"""loadsmith: data-warehouse load jobs written as Spark DataFrame plans.

The package validates raw feed fields, resolves counterparty keys through
prioritised lookups, selects the latest record per key, maintains Type 2
dimension history, applies change feeds, expands repayment schedules and
flattens instrument XML.  Every job is a function that builds a DataFrame
plan; Catalyst decides the physical strategy.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
