"""Validate deliveries and append them to the warehouse.

Each channel has a module that validates its deliveries and converts them to a `Submission`.
`load.load` writes submissions, and receipts are computed from the written records.
"""
