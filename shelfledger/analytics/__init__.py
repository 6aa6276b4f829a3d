"""Assortment, pricing and trend reports built on the catalogue history."""
