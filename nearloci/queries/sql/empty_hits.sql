SELECT genome FROM orfs EXCEPT SELECT genome FROM raw_hits
