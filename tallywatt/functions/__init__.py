"""Column expressions for time, money and tariff codes. All are independent of the session time zone."""
