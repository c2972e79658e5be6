-- The raw feature rows whose ds is a real date written yyyy-MM-dd.
SELECT * FROM user_features WHERE length(ds) = 10 AND try_cast(ds AS DATE)::VARCHAR = ds
