"""Market, data quality and advert lifecycle reports."""
