"""Inputs and storage: table folders, feed documents, the URL fetcher, marks and the table store."""
