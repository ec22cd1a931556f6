"""Star schema reports that supplement the stored marts. ``data_dir`` is a warehouse or a directory of plain tables."""
