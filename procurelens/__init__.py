"""Procure-to-pay analytics on Spark.

Follows purchasing documents from requisition to purchase order, goods
receipt, invoice and payment, scores supplier delivery, three-way matching and
payment progress, checks the source tables against their constraints and
business rules, and scores whether an ERP rollout is ready to go live.  Every
job is a DataFrame function over the tables of one snapshot.
"""

from procurelens.params import DEFAULT_PARAMS, DEFAULT_POLICY, Params, Policy
from procurelens.sources.tables import Tables, as_tables

__all__ = ["DEFAULT_PARAMS", "DEFAULT_POLICY", "Params", "Policy", "Tables", "as_tables"]
