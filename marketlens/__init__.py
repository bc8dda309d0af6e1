"""marketlens: marketplace analytics on Spark.

Loads raw marketplace drops (orders, items, payments, reviews, customers,
sellers, products, locations) into validated tables, cleans and profiles them,
answers business questions, maintains summary tables and daily KPIs, computes
distribution and concentration statistics, and trains delivery-time models.
Every job is a DataFrame, Structured Streaming or Spark ML plan.
"""

from marketlens.session import get_session
from marketlens.sources.tables import Tables

__all__ = ["Tables", "get_session"]
