from shelfledger.cli import main

main()
