"""Readers, writers and two persistent stores: dated snapshots and keyed tables."""
