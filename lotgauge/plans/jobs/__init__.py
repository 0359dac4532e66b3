"""Jobs that run the reports, store them and raise the alert. Each can be interrupted at any point and safely rerun."""
