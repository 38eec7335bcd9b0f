-- Rating times as dd-MM-yyyy hh:mm in UTC with a 12-hour clock.
SELECT item_key, user_key, ts, strftime(make_timestamp(ts * 1000000), '%d-%m-%Y %I:%M') AS ts_text
FROM product_ratings
