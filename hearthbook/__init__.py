"""Billing and collections analytics for residential buildings, on Spark DataFrames.

The library loads buildings, units, people, monthly statements, expense lines and bank
payments; validates and upserts incoming files; splits each month's expenses among units;
applies tiered late fees; and reports on cash flow, collections, debtors and payment habits.
Every operation is a DataFrame transformation, so Catalyst plans it and the same code runs
on one machine or a cluster.
"""

from hearthbook.model import Ledger

__all__ = ["Ledger"]
