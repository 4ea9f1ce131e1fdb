"""Readers for the shop tables and the topic feeds, batch and streaming."""
