-- The branch whose name holds an apostrophe.
SELECT * FROM branch_ref WHERE branch_name = 'O''Varel Quay'
