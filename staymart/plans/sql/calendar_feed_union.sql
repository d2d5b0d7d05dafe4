-- Calendar rows in the columns every city feed shares.
SELECT listing_id, date, available, price, city FROM calendar
