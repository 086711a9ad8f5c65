"""Jobs over a folder of tables or a store: reports, audits, the batch pipeline and exports."""
