"""Readers and writers: landed feeds, the id ledger, watch exports, CSV exchange, snapshots."""
